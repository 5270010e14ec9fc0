-- The raw table equals the source as a multiset.
SELECT * FROM stock_movement
