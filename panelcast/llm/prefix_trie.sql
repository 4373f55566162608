-- One row for each prefix that ends inside a block of four turns. The key (p1, p2) stands for
-- all turns before the block, so blocks of any depth are rolled up together.
SELECT first_turn, p1, p2, t1, t2, t3, t4,
       4 - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id,
       count(*) AS n_convs,
       sum(gain) AS gain,
       sum(leaves) AS n_leaves
FROM {blocks}
GROUP BY first_turn, p1, p2, ROLLUP (t1, t2, t3, t4)
