-- Every field of a document, with its parent, the kind of value that it takes, and whether it must.
SELECT parent, concat_ws('.', nullif(parent, ''), unnest(names)) AS field, expected, required
FROM (VALUES
    ('', ['meta'], 'OBJECT', true),
    ('', ['dias', 'notas', 'turnos_por_persona'], 'ARRAY', true),
    (NULL, ['dias[]', 'notas[]', 'turnos_por_persona[]'], 'OBJECT', true),
    ('meta', ['mes', 'horario_domingo', 'horario_jueves', 'verso', 'ubicacion'], 'text', true),
    ('meta', ['anio'], 'integer', true),
    ('meta', ['stats'], 'OBJECT', true),
    ('meta.stats', ['cultos', 'servidores', 'roles', 'turnos'], 'integer', true),
    ('dias[]', ['tipo', 'fecha'], 'text', true),
    ('dias[]', ['asignados'], 'OBJECT', true),
    ('dias[]', ['disponibles'], 'ARRAY', false),
    ('dias[]', ['asignados.*', 'disponibles[]'], 'text', false),
    ('notas[]', ['label', 'texto'], 'text', true),
    ('turnos_por_persona[]', ['nombre'], 'text', true),
    ('turnos_por_persona[]', ['turnos'], 'integer', true),
    ('turnos_por_persona[]', ['estilo'], 'text', false)
) AS fields(parent, names, expected, required)
