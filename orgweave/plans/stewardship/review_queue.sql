WITH RECURSIVE
-- include: operators/place_pairs.sql
-- include: operators/labelled_pairs.sql
SELECT id_1, id_2, score, occurrences,
    row_number() OVER (ORDER BY occurrences DESC, abs(score - 70), id_1, id_2) AS queue_no
FROM place_pairs ANTI JOIN labelled USING (id_1, id_2) WHERE score BETWEEN 60 AND 79
