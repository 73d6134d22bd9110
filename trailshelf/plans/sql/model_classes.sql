-- The classes of the valid models.
WITH ${models}
FROM classes
