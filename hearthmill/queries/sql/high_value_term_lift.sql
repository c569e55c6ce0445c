SELECT * EXCLUDE (state, type) FROM ${segment_term_lift} WHERE state = 'All' AND type = 'All'
