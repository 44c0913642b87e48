WITH opinions AS (
    SELECT least(id_1, id_2) AS low, greatest(id_1, id_2) AS high, reviewer,
        first(is_match ORDER BY reviewed_at DESC, review_id DESC) AS is_match
    FROM pair_reviews WHERE is_match IS NOT NULL AND id_1 <> id_2 GROUP BY low, high, reviewer
),
compared AS (
    SELECT own.reviewer, own.is_match,
        count(*) FILTER (peer.is_match = own.is_match) - count(*) FILTER (peer.is_match <> own.is_match) AS support
    FROM opinions own LEFT JOIN opinions peer
        ON own.low = peer.low AND own.high = peer.high AND own.reviewer <> peer.reviewer
    GROUP BY own.low, own.high, own.reviewer, own.is_match
)
SELECT reviewer, count(*) AS pairs, count(*) FILTER (is_match) AS matches,
    count(*) FILTER (support > 0) AS upheld, count(*) FILTER (support < 0) AS outvoted,
    upheld / nullif(upheld + outvoted, 0) AS agreement
FROM compared GROUP BY reviewer
