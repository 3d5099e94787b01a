SELECT * FROM {{monthly_burn}}
