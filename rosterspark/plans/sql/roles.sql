-- The five roles in display order.
SELECT * FROM (VALUES
    (0, 'obs', 'OBS', 'obs'),
    (1, 'cam1', 'Cám 1', ''),
    (2, 'cam2', 'Cám 2', ''),
    (3, 'proy1', 'Proy 1', ''),
    (4, 'proy2', 'Proy 2', '')
) AS listed(role_pos, role, role_label, role_style)
