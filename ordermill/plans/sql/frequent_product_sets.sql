-- uses: frequent_sets
SELECT products, len(products) AS set_size, orders, support FROM frequent_sets WHERE set_size > 1
