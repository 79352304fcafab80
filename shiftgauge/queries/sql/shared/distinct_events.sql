SELECT DISTINCT
    *,
    if(json_valid(payload), if(json_type(payload) = 'OBJECT', payload, NULL), NULL) AS object
FROM metric_events
