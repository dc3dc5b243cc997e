-- Distinct non-null symbols of the annual summary.
SELECT DISTINCT symbol FROM ({annual_summary}) a WHERE symbol IS NOT NULL
