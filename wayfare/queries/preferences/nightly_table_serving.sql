-- The composed lists, with the refreshed store in the place of the given one.
WITH refreshed AS MATERIALIZED {{preference_store_refresh}}
SELECT * FROM (WITH pref_store AS (FROM refreshed) FROM {{composed_preferences_job}})
