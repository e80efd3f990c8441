-- uses: current_lines=early_landed_lines, regional_lists
-- The regional lists of the history landed before 2 July 2025.
SELECT * FROM regional_lists
