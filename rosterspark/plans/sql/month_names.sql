-- The twelve month names with their numbers.
SELECT month_name, month_no
FROM unnest(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
             'septiembre', 'octubre', 'noviembre', 'diciembre'])
    WITH ORDINALITY AS names(month_name, month_no)
