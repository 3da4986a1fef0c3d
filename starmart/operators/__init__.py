"""Table operators: latest-arrival selection, merges, history, joins, cursors and checks."""
