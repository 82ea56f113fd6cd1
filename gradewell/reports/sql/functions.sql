-- The SQL form of gradewell.functions.exact. A mean is written rounded_mean(sum(micros(x)), count(x), 2).
-- Both ratios round halves away from zero and are null if there is nothing to divide by.

CREATE OR REPLACE TEMPORARY FUNCTION micros(x DOUBLE) RETURNS DOUBLE
RETURN if(rint(x * 1e6) / 1e6 = x, rint(x * 1e6), x * 1e6);

CREATE OR REPLACE TEMPORARY FUNCTION rounded_mean(total_micros DOUBLE, n BIGINT, decimals INT) RETURNS DOUBLE
RETURN round(try_divide(total_micros, n * pow(10, 6 - decimals))) / pow(10, decimals);

CREATE OR REPLACE TEMPORARY FUNCTION rounded_percent(part BIGINT, whole BIGINT, decimals INT) RETURNS DOUBLE
RETURN round(try_divide(part * pow(10, 2 + decimals), whole)) / pow(10, decimals);
