SELECT place_id, rating, net_change FROM {{score_workings}}
