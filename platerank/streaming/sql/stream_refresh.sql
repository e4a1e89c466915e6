FROM {{weekly_refresh}}
