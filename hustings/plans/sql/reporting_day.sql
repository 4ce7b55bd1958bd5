-- The day as of which the reports are built.
SELECT DATE '2019-12-12' AS as_of
