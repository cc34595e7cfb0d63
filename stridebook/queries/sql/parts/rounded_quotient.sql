lambda dividend, divisor: sign(dividend) * ((2 * abs(dividend) + divisor) // nullif(2 * divisor, 0))
