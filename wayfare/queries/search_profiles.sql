-- What the traveller segments are formed from.
SELECT userid, count(*) AS searches, count(DISTINCT (dep, arr)) AS routes,
    count(DISTINCT dt) AS active_days,
    count(*) FILTER (searchcabincode IN ('C', 'F')) / count(*) AS premium_share
FROM {{routed_searches}} WHERE userid <> '0' GROUP BY userid
