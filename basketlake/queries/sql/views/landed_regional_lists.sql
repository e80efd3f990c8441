-- uses: current_lines=landed_lines, regional_lists
-- The regional lists of the whole landed history.
SELECT * FROM regional_lists
