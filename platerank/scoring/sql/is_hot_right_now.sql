SELECT place_id, net_change, is_hot_right_now FROM {{score_workings}}
