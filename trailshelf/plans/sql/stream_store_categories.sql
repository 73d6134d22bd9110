-- The confident store categories once every row has arrived.
WITH ${crawled}
FROM confident
