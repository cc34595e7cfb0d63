(list_reduce([(sum(montant_prime) * 100)::HUGEINT, count(*) FILTER (eligible_prime)],
             {{parts/rounded_quotient}})::BIGINT * 0.01)::DECIMAL(12, 2)
