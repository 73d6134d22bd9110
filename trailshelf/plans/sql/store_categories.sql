-- The categories that each store confidently sells.
WITH ${crawled}
FROM confident
