FROM {{restaurant_scores}} WHERE is_hidden_gem
