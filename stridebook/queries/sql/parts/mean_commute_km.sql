list_reduce([sum(distance_bureau_km::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT,
             count(distance_bureau_km) * 100000000], {{parts/rounded_quotient}}) / 10
