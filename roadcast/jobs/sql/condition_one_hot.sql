WITH vocabulary AS (
    SELECT list_sort(list_distinct(list(condition_text)))[2:] AS kept FROM training_slots
)
SELECT
    slot_id,
    list_transform(kept, lambda label: (label IS NOT DISTINCT FROM condition_text)::INT)
        AS indicators,
    if(list_contains(kept, condition_text), 'cond_' || condition_text, NULL) AS hot_name
FROM (SELECT *, (SELECT kept FROM vocabulary) AS kept FROM training_slots)
