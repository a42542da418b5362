-- The directors whom both platforms carry, with their number of titles on each.
-- Titles are counted before the join, since one director may have a large share of them.
WITH on_amberfen AS (SELECT director, count(*) AS n_amberfen FROM {amberfen} GROUP BY director),
on_bluewick AS (SELECT director, count(*) AS n_bluewick FROM {bluewick} GROUP BY director)
SELECT director, n_amberfen, n_bluewick
FROM on_amberfen JOIN on_bluewick USING (director)
