-- The mean of total_amount, rounded half away from zero in whole numbers of cents.
(sign(sum(total_amount))
 * (((abs(sum(total_amount)) * 200)::HUGEINT + count(total_amount))
    // (2 * nullif(count(total_amount), 0)))::DECIMAL(30, 0)
 * 0.01)::DECIMAL(18, 2)
