list_reduce([sum(distance_m::VARCHAR::DECIMAL(28, 6) * 1000000)::HUGEINT, count(distance_m) * 10000000],
            {{parts/rounded_quotient}}) / 100
