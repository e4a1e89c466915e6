FROM {{cdc_cycle}}
