"""Reports over silver order lines: revenue, products, baskets, customers, orders and sketches.

Order lines are aggregated before window functions are applied, so a window partition holds at most
one row per day or month. Orderings that grow with the data use ``operators.running`` instead.
"""
