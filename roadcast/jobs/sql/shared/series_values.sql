-- uses: series
-- The clean series with one row per variable.
SELECT * FROM series UNPIVOT (reading FOR variable IN (temperature_f, humidity_pct, pressure_in))
