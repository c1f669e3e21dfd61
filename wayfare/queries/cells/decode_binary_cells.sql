WITH words AS (
    SELECT rowkey, qualifier, bits, fraction_bits,
        if(regexp_full_match(value, '[0-9a-fA-F]*') AND length(value) * 4 = bits,
            TRY_CAST('0x' || value AS UBIGINT)::HUGEINT, NULL) AS word
    FROM {{newest_cells}}
    LEFT JOIN (VALUES
        ('tier', 16, NULL), ('trips', 32, NULL), ('miles', 64, NULL),
        ('share', 32, 23), ('score', 64, 52), ('member', 8, NULL)
    ) AS t (qualifier, bits, fraction_bits) USING (qualifier)
    WHERE family = 'stat'
), numbers AS (
    SELECT rowkey, qualifier,
        1::HUGEINT << (bits - 1) AS sign_bit, 1::HUGEINT << fraction_bits AS one,
        word % sign_bit // one AS exponent, sign_bit // one - 1 AS top,
        word - word // sign_bit * sign_bit * 2 AS whole,
        if(word >= sign_bit, -1, 1) * CASE
            WHEN exponent = top THEN if(word % one = 0, 'inf', 'nan')::DOUBLE
            ELSE (sign(exponent) + word % one / one) * pow(2, greatest(exponent, 1) - top // 2)
        END AS floating
    FROM words
)
SELECT rowkey,
    (max(whole) FILTER (qualifier = 'tier'))::SMALLINT AS tier,
    (max(whole) FILTER (qualifier = 'trips'))::INT AS trips,
    (max(whole) FILTER (qualifier = 'miles'))::BIGINT AS miles,
    (max(floating) FILTER (qualifier = 'share'))::FLOAT AS share,
    max(floating) FILTER (qualifier = 'score') AS score,
    max(whole) FILTER (qualifier = 'member') <> 0 AS member
FROM numbers GROUP BY rowkey
