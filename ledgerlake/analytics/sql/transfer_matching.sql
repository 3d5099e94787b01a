SELECT * EXCLUDE (raw_ids) FROM {{matched_legs}}
