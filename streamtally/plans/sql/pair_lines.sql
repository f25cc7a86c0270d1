-- Every pair rendered as '(key,value)', a null value as null.
SELECT '(' || CAST(key AS VARCHAR) || ',' || coalesce(CAST(value AS VARCHAR), 'null') || ')' AS line FROM keyed_values
