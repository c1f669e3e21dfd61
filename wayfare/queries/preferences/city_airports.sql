SELECT * FROM (VALUES ('SHS_C', 'SHA'), ('BJS_C', 'PEK'), ('CQS_C', 'CKG')) AS t (city, airport)
