CREATE OR REPLACE FUNCTION ${object:day_interval}(end_date DATE, start_date DATE)
RETURNS INT
COMMENT 'The calendar days between two dates in either order, null if either is null.'
RETURN abs(datediff(end_date, start_date))
