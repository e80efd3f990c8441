-- uses: current_lines=early_landed_lines, snapshot_sizes
-- The snapshot sizes of the history landed before 2 July 2025.
SELECT * FROM snapshot_sizes
