SELECT hash, pruning_point, unhex('0' || pruning_point) AS padded
FROM blocks WHERE pruning_point IS NOT NULL AND length(pruning_point) % 2 = 1
