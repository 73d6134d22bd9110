-- The listed weights of the valid models.
WITH ${models}
FROM weights
