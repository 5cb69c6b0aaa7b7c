from reelkin.cli import main

main()
