SELECT * EXCLUDE (rk) FROM {{offline_preferences_job}} WHERE rk = 1
