-- 0.7 to the power of the age, exactly.
SELECT age, (list_product(list_transform(range(15), lambda day: if(day < age, 7, 10)))::BIGINT
    * 0.000000000000001)::DECIMAL(30, 15) AS weight
FROM range(16) AS t (age)
