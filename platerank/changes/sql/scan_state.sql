SELECT * REPLACE (md5({{tracked_image}}) AS hash) FROM restaurant_hashes
