-- The report week when no week is requested: the latest ISO week label, never a fall-back.
SELECT '' AS target, MAX(strftime(datetime, '%G-W%V')) AS week_label, false AS fell_back
FROM pos_lines
