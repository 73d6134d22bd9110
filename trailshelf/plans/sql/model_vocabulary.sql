-- The features of the valid models.
WITH ${models}
FROM vocabulary
