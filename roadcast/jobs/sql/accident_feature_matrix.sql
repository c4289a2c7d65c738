-- uses: usable_slots
WITH vocabulary AS (
    SELECT list_sort(list_distinct(list(condition_text)))[2:] AS kept FROM usable_slots
), vectors AS (
    SELECT
        slot_id,
        station_id,
        idx,
        [accident, acc_lt4, acc_eq4, acc_gt4, temperature_f, humidity_pct, pressure_in]
            || [hour(ts), isodow(ts) - 1, month(ts), is_day]
            || list_transform(kept, lambda label: (label IS NOT DISTINCT FROM condition_text)::INT)
            AS vector
    FROM (SELECT *, (SELECT kept FROM vocabulary) AS kept FROM usable_slots)
), entries AS (
    SELECT * EXCLUDE (vector), generate_subscripts(vector, 1) AS place, unnest(vector) AS entry
    FROM vectors
), scaled AS (
    SELECT
        *,
        min(entry) OVER places AS low,
        (entry - low) / coalesce(nullif(max(entry) OVER places - low, 0), 1) AS unit_value
    FROM entries
    WINDOW places AS (PARTITION BY place)
)
SELECT
    slot_id,
    station_id,
    idx,
    list(unit_value ORDER BY place) FILTER (place > 4) AS features,
    list(unit_value ORDER BY place) FILTER (place <= 4) AS targets
FROM scaled
GROUP BY ALL
