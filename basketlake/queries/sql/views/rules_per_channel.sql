-- uses: market_lines=channel_lines, rule_counts
-- The rules of each distribution channel.
SELECT * FROM rule_counts
