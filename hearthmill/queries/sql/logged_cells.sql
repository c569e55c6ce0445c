-- One row per archived listing, mode and target, with its listed value, stated value and usable guess.
WITH listings AS (SELECT * FROM archived_listings)
SELECT *
FROM (SELECT *, unnest(['analysis_safe', 'price_model_safe']) AS mode FROM ${listed_and_stated})
LEFT JOIN ${usable_guesses} USING (record_id, mode, target)
