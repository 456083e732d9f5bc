-- Path order padded on the right with zeros to ten characters, never cut.
SELECT path_order, path_order || repeat('0', greatest(10 - length(path_order), 0)) AS padded
FROM flight_records
