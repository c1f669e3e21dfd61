WITH figures AS (
    SELECT user_id AS rowkey, count(*) AS n, max(order_id) AS newest,
        count(*) FILTER (cabin IN ('C', 'F')) / count(*) AS ratio
    FROM air_order_details WHERE user_id <> '' GROUP BY ALL
)
SELECT * FROM (
    SELECT rowkey, printf('%08x', n) AS trips, lower(lpad(hex(newest), 16, '0')) AS last_order,
        printf('%016x', coalesce(
            ((exponent + 1022) << 52) + (ratio * pow(2, 52 - exponent))::BIGINT, 0))
                AS premium_share,
        if(ratio > 0, 'ff', '00') AS premium
    FROM (SELECT *, floor(log2(nullif(ratio, 0)))::BIGINT AS exponent FROM figures)
) UNPIVOT (value FOR qualifier IN (trips, last_order, premium_share, premium))
