FROM {{upsert_restaurants}}
