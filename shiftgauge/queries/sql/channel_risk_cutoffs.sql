SELECT channel_id, fact_rows, COLUMNS('_cutoff')::DOUBLE FROM cutoffs
