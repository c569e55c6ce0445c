-- The quality columns for the rows of a relation "counted", which has the text flags and counters.
SELECT *,
    if(is_blank_text OR is_placeholder_text, 0, least(100, greatest(0, round_even(
        40e0 + 0.18e0 * least(word_count, 220) + 2 * least(sentence_count, 8) + 3 * least(amenity_hit_count, 8)
        + 0.18e0 * least(unique_word_count, 80) + 0.25e0 * least(digit_count, 20)
        + CASE WHEN word_count < 12 THEN -28 WHEN word_count <= 24 THEN -15 WHEN word_count > 120 THEN 6 ELSE 0 END
        - if(sentence_count <= 1, 8, 0) - if(has_duplicate_text_within_state, 14, 0), 0))))::INT AS quality_score,
    CASE
        WHEN is_blank_text OR is_placeholder_text THEN 'placeholder'
        WHEN quality_score < 20 THEN 'weak' WHEN quality_score < 50 THEN 'usable' ELSE 'rich'
    END AS quality_label,
    quality_label IN ('usable', 'rich') AS is_quality_filtered_text
FROM counted
