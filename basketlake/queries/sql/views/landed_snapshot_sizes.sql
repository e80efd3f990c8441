-- uses: current_lines=landed_lines, snapshot_sizes
-- The snapshot sizes of the whole landed history.
SELECT * FROM snapshot_sizes
