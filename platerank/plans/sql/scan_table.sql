FROM raw_restaurants
