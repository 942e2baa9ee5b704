-- Net positions of the busiest address.
-- uses: net_positions, busiest_address
SELECT * EXCLUDE (address) FROM net_positions SEMI JOIN busiest_address USING (address)
