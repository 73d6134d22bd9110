-- The pairs outside the vocabulary that a thousandth of the kept rows have.
WITH ${crawled}
SELECT pair, count(*) AS estimated_rows FROM kept JOIN pairs USING (text_no)
WHERE pair NOT IN (SELECT feature FROM vocabulary WHERE model_name = 'current')
GROUP BY pair HAVING 1000 * count(*) >= (SELECT count(*) FROM kept)
