-- An expression: the image of the tracked fields of the row at hand.
to_json(struct_pack(address, hours, name, photo_url, price_level, rating, review_count, types,
                    website))::VARCHAR
