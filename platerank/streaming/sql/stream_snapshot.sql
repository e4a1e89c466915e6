FROM {{build_snapshot}}
