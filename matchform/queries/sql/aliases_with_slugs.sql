SELECT *, replace(replace(lower(canonical_name), ' ', '_'), '''', '') AS slug FROM team_aliases
