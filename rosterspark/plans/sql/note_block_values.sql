-- What each document's block of notes shows, without its markup.
-- uses: period_notes
SELECT doc_id, team_id, period, count(note_pos)::INT AS n_notes,
    coalesce(string_agg(concat(label, '|', text), chr(10) ORDER BY note_pos)
        FILTER (note_pos IS NOT NULL), '') AS shown
FROM schedule_archive LEFT JOIN period_notes USING (doc_id, team_id, period)
GROUP BY ALL
