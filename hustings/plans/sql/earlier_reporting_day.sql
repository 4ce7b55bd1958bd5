-- The day as of which the earlier reports were built.
SELECT DATE '2019-12-03' AS as_of
