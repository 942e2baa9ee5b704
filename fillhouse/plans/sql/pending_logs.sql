-- The matching logs inside each mode's next range.
-- uses: index_plan
SELECT l.* FROM matching_logs l JOIN index_plan USING (mode)
WHERE block_number >= start_block AND block_number < target_block
