FROM {{cdc_cycle}} WHERE change_type = 'UPDATE'
