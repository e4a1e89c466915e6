FROM {{backfill_change_log}}
