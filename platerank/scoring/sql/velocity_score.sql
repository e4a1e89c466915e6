SELECT place_id, net_change, velocity_score FROM {{score_workings}}
